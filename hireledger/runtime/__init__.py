"""What every layer needs from the cluster: a session, shared folders, scratch space and literal rows."""
