"""DataFrame -> DataFrame operators over parsed city sale rows."""
