"""Export readers, and tables that can be safely overwritten or updated."""
