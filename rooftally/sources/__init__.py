"""Storage layer: input tables, warehouse tables and scratch space."""
