"""Customer support operators: message sync, inbox, replies, and reply suggestions."""
