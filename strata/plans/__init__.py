"""The retail jobs: silver builders, gold loaders, reports and their entry points."""
