"""Ready-made jobs. Each takes a session and a data folder and returns its result.

Jobs that write do so in a new warehouse or folder under the session's checkpoint folder, and
return what they read back. To write somewhere lasting, call the functions that they are made of.
"""
