"""Web resource audience reports: reach, demographics, engagement and overlap."""
