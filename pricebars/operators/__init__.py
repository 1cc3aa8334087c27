"""DataFrame operators of the transform: renaming, cleaning, month boundaries,
monthly profit, newest-run selection, data-quality reports and result upkeep."""
