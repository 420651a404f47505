"""The expense ledger and its join to orders."""
