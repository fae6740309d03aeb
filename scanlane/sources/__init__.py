"""Reading the store and the request log, and publishing store versions."""
