"""DataFrame-to-DataFrame operators: the ordering, billing, kitchen, catalog,
user and analytics logic, each over whole tables."""
