"""Multi-stage jobs: staged runs that resume and dashboard refreshes that publish atomically."""
