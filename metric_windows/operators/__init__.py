"""DataFrame transforms. Those in the message-to-vector pipeline support both batch and streaming input."""
