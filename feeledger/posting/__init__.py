"""Post staged lines: sync the master tables and build the ledger headers and details."""
