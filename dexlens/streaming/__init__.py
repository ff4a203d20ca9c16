"""Incremental maintenance of the state tables from the trade feed, batch by batch."""
