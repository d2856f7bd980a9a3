"""TV channel audience reports by time band and calendar period."""
