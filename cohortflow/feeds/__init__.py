"""One module per vendor, each parsing that vendor's raw payloads into typed rows."""
