"""Reports on sites, apps and online advertising."""
