"""Pattern mining and ML on order lines. Models are trained on data before a cutoff date and applied to later data."""
