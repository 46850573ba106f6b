"""Login security: detection rules, the login monitor, and the jobs built on their alerts."""
