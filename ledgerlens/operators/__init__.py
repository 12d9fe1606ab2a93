"""Table operators the alert detectors are built from."""
