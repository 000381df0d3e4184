"""Jobs: each composes operators over the landed tables of a data folder."""
