"""Read-only reports and audits over the feed and the warehouse."""
