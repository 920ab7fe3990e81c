"""User activity and acquisition channel metrics derived from sessions."""
