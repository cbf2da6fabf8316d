SELECT photo_id, longitude, latitude, ordinal, country FROM placed
