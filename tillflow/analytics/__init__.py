"""Business metrics, implemented as DataFrame transformations over cleaned records."""
