"""Jobs over the contact-record tables: per-feed and per-file quality runs and reports."""
