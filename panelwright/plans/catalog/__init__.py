"""Search and export jobs for catalogues, dictionaries and the airing log."""
