"""Web crawl processing: URL filtering, and text and metadata extraction from web archives."""
