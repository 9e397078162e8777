"""Multi-step jobs that take storage paths, write outputs and are safe to rerun."""
