"""DataFrame operators: masks, profiles, per-entity statistics, fills, joins."""
