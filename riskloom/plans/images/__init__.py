"""Chest X-ray images: dataset auditing and pneumonia screening."""
