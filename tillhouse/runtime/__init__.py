"""What jobs need of their surroundings: a session, shared scratch space, files and threads."""
