"""DataFrame-to-DataFrame operators over notices, requests and universities."""
