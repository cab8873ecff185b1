"""Two small synthetic exports and their lookup tables. Some records are intentionally malformed."""

LOOKUPS = {
    "branches": [(1, "AFRICA"), (2, "AMERICA"), (3, "ASIA"), (4, "EUROPE")],
    "fee_modules": [(1, "academic"), (2, "academicmisc"), (3, "hostel")],
    "entry_modes": [
        ("DUE", "D", 0),
        ("REVDUE", "C", 1),
        ("SCHOLARSHIP", "C", 15),
        ("CONCESSION", "C", 15),
        ("SCHOLARSHIPREV/REVCONCESSION", "D", 16),
        ("RCPT", "C", 2),
        ("REVRCPT", "D", 3),
        ("JV", "C", 4),
        ("REVJV", "D", 5),
        ("PMT", "D", 6),
        ("REVPMT", "C", 7),
        ("Fundtransfer", "C", 8),
    ],
    "feecategory": [("BUILDING", 1), ("BUILDING", 2)],
    "feetypes": [
        (1, 1, "Tuition Fee", 1, 1, 5, "Tuition Fee", 1),
        (2, 1, "Retired Fee", 1, 1, 9, "Retired Fee", 1),
    ],
}

LEDGER_FILE = '''\
Fee ledger export

From,01-04-2020
To,30-04-2020
,,,
Sr,Date,AcadYear,FinYear,Category,Mode,Voucher,Roll,Adm
1,01-04-2020,20,21,G,DUE,V1,N1,A1,on,BUILDING,ASIA,P,D,B,,Tuition Fee,1000,0,0,0,0,0,0,0,0,
2,2020-04-01,20,21,G,DUE,V1,N1,A1,on,BUILDING,ASIA,P,D,B,,Mess Fee,300,0,0,0,0,0,0,0,0,same date as row 1
3,04/02/2020,20,21,G,RCPT,V2,N1,A1,on,BUILDING,ASIA,P,D,B,3.02E+11,Tuition Fee,0,600,0,0,0,0,0,0,0,month first
4,02-04-2020,20,21,G,RCPT,V2,N1,A1,on,BUILDING,ASIA,P,D,B,302000000000,Mess Fine,0,25.50,0,0,0,0,0,0,0,Fine beats Mess
5,03-04-2020,20,21,G,REVRCPT,V3,N1,A1,on,BUILDING,ASIA,P,D,B,RE+2,Tuition Fee,0,100,0,0,0,0,0,0,0,receipt is not numeric
6,03-04-2020,20,21,G,FUNDTRANSFER,V4,N1,A1,on,BUILDING,ASIA,P,D,B,R3,Tuition Fee,0,0,0,0,0,0,0,0,-40,
7,04-04-2020,20,21,G,CONCESSION,V5,N1,A1,on,BUILDING,ASIA,P,D,B,,Tuition Fee,0,0,50,0,0,0,0,0,0,
8,04-04-2020,20,21,G,SCHOLARSHIP,V6,N1,A1,on,BUILDING,ASIA,P,D,B,,Tuition Fee,0,0,0,200,0,0,0,0,0,
9,05-04-2020,20,21,G,REVCONCESSION,V7,N1,A1,on,BUILDING,ASIA,P,D,B,,Tuition Fee,0,0,0,0,10,0,0,0,0,
10,06-04-2020,20,21,G,JV,V8,N2,A2,on,General,EUROPE,P,D,B,,Late Fine,0,0,0,0,0,0,70,0,0,no receipt
11,06-04-2020,20,21,G,REVJV,V9,N2,A2,on,General,EUROPE,P,D,B,,library fine,0,0,0,0,0,0,30,0,0,merges with row 10
12,07-04-2020,20,21,G,PMT,V10,N3,A3,on,,NOWHERE,P,D,B,R4,Tuition Fee,0,0,0,0,0,0,0,15,0,unknown branch
13,07-04-2020,20,21,G,DUE,V11,N2,A2,on,General,EUROPE,P,D,B,,,80,0,0,0,0,0,0,0,0,blank head
14,07-04-2020,20,21,G,OPENING,V12,N2,A2,on,General,EUROPE,P,D,B,,Tuition Fee,5,0,0,0,0,0,0,0,0,unrouted mode
15,08-04-2020,20,21,G,REVDUE,V13,N2,A2,on,General,EUROPE,P,D,B,,Dean's Fee,,,,,,20,,,,"blank amounts, ""quoted"""
16,09-04-2020,20,21,G,CONCESSION,V14,N2,A2,on,General,EUROPE,P,D,B,,Tuition Fee,0,3,5,7,0,0,0,0,0,paid is not posted
17,25/04/2020,20,21,G,RCPT,V15,N2,A2,on,General,EUROPE,P,D,B,R5,Tuition Fee,0,9,0,0,0,0,0,0,0,bad date
18,10-04-2020,20,21,G,RCPT,V16,N2,A2,on,General,EUROPE,P,D,B,R6,Tuition Fee,0,12x,0,0,0,0,0,0,0,bad amount
19,10-04-2020,too short
'''

SIMPLE_FILE = """\
DUE,2020-04-01,A1,,N1,,1000,0,0,0,0
DUE,2020-04-01,A1,,N1,,300,0,0,0,0
CONCESSION,2020-04-01,A1,,N1,,0,0,50,0,0
RCPT,2020-04-02,A1,R1,N1,2020-04-02,0,600,0,0,0
PMT,2020-04-02,A1,R1,N1,2020-04-02,0,0,0,0,15
REVDUE,2020-04-03,A1,,N1,,20,0,0,0,0
"""
