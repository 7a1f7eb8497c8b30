"""DataFrame -> DataFrame operators over readings and summaries."""
