"""Trip event encoding, decoding and the live demand stream."""
