"""DataFrame transformations shared by reports, analyses and jobs."""
