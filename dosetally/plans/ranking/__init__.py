"""Rankings of the most administered vaccines per state, and the dashboards built on them."""
