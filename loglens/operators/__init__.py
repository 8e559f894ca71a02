"""DataFrame operators: parsing, cleaning, quality figures, rankings, traffic and sketches."""
