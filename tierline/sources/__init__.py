"""Readers for the warehouse's input tables, the policy documents and the archive text."""
