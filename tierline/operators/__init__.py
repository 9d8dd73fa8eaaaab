"""DataFrame operators over policies, catalog layouts and table rows."""
