"""Writers for load scripts, export files and relational databases."""
