"""Campaign performance for the shop's owned channels: text message, email and messenger."""
