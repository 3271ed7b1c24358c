"""Wellbeing, lifestyle and intent models. They describe associations and are not medical advice."""
