"""Command-line interface with one subcommand per job, grouped by domain."""
