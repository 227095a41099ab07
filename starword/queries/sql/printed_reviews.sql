SELECT concat(id, ';', review, ';', category, ';', aspect, ';', sentiment) AS line FROM reviews
