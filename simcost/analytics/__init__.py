"""Audits and analyses built on the invoices, the registry and the attributed charges."""
