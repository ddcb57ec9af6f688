"""Pipeline entry points for a scheduler: daily load, warehouse refresh and end-to-end run."""
