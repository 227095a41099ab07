"""What jobs need from the cluster: a session, shared storage, size checks and checkpoints."""
