"""Brand tracking survey reports: crosstabs, banners, pooled waves, trends and question coverage."""
