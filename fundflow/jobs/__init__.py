"""Jobs that keep the warehouse tables up to date. Each can be rerun after a failure."""
