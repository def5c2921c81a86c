"""Post-transplant infection incidence and infection-free survival."""
