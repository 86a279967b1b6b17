"""t-SNE (van der Maaten and Hinton, 2008) over a whole table."""
