"""Finance, risk, marketing and operations reports, implemented as DataFrame transformations."""
