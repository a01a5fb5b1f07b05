"""Named jobs over folders of registry and transit tables, and their reference SQL."""
