"""Load landed pages into a replica, in all-or-nothing batches or record by record."""
