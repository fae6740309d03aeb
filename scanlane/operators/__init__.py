"""DataFrame-to-DataFrame operators over the store and the request log."""
