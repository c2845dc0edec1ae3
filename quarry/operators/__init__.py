"""DataFrame transforms.  None of them reads or writes storage."""
