"""Data sources and sinks: the inbox, its file formats, the market data feed and the store."""
