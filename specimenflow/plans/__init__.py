"""The joins and filters that exports, pulls and streams share. Nothing here runs an action."""
