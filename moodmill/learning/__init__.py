"""Models trained on human ratings or unlabelled text."""
