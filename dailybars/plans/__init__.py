"""Incremental-run planning: the ledger of processed dates and the end-to-end job."""
