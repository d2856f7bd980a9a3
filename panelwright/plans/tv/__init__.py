"""TV reports: time bands, airings, behavioural audiences and request-driven reports."""
