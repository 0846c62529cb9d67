"""Writers that publish their output atomically, so any job can be safely rerun."""
