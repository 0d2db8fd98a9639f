SELECT topic, "partition", "offset", batch_id, kafkaTopic, pkg, uuid, rectime, entry1, entry1Id, nameId, name,
  cid, topicId, channel, ip, bdModel, country, region, city, verCode, isVip, dpi, duration, playPerc, page,
  prevPage, session, corrupt
FROM decoded
