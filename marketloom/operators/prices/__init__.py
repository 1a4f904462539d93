"""Compare marketplace offers with the shop's list prices."""
