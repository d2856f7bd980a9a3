"""Online advertising reports: campaigns, networks, monitoring and ad-tag counts."""
