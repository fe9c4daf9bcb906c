"""Readers for the landing tables, the mailbox and the stored workbooks."""
