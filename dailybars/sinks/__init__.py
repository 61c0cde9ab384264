"""Sinks: guarded, stamped report outputs and their listing."""
